"""NumPy kernels that run inside Spark tasks (grouped or batched pandas
functions). They see one series' small summary or one series' buckets at a
time, never a whole table."""
