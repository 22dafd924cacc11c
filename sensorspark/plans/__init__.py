"""Named jobs built from the operators.

``SensorPipeline`` holds the shared stages of one run (current rows, timed
rows, the resampled and rebased series, the wide timeline) and materializes
each once to the run's workspace. The module-level job functions in
``landing``, ``series``, ``profiling``, ``forecasting``, ``diagnosis`` and
``streams`` take ``(spark, data_dir)`` and return the result DataFrame.
"""

from sensorspark.plans.pipeline import SensorPipeline

__all__ = ["SensorPipeline"]
