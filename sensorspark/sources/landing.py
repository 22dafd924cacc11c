"""Current copy of landed files.

A file can land several times: a re-upload repeats it completely, an earlier
upload may be a truncated prefix, and single rows can repeat exactly. The
current copy of a file is the rows of its latest upload (latest arrival, then
larger upload id), each line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_uploads(
    landed: DataFrame,
    file_col: str = "file",
    time_col: str = "ingested_at",
    uploads: DataFrame | None = None,
) -> DataFrame:
    """``(file, upload_id)`` of the winning upload of every file.

    The candidates are the uploads seen in ``landed``, plus those of the
    ``uploads`` manifest when given, so an upload that landed no rows still
    supersedes earlier ones. One aggregate over the (small) set of distinct
    uploads; map-side combining keeps the shuffle to one row per upload and
    partition.
    """
    cands = landed.select(
        F.col(file_col).alias("file"), "upload_id", F.col(time_col).alias("arrived_at")
    )
    if uploads is not None:
        cands = cands.unionByName(
            uploads.select(F.col("path").alias("file"), "upload_id", F.col("uploaded_at").alias("arrived_at"))
        )
    # A hash aggregate first reduces the raw rows to one row per upload; the
    # struct comparison then runs on that small set only.
    uploads_seen = cands.distinct()
    return uploads_seen.groupBy("file").agg(
        F.max_by("upload_id", F.struct("arrived_at", "upload_id")).alias("upload_id")
    )


def latest_copies(
    landed: DataFrame,
    file_col: str = "file",
    time_col: str = "ingested_at",
    uploads: DataFrame | None = None,
) -> DataFrame:
    """Rows of each file's latest upload, repeated rows included. Enough for
    maxima and minima, which repeats don't change."""
    winners = latest_uploads(landed, file_col, time_col, uploads).select(
        F.col("file").alias(file_col), "upload_id"
    )
    return landed.join(winners, [file_col, "upload_id"], "left_semi")


def current_rows(
    landed: DataFrame,
    key: tuple[str, ...] = ("upload_id", "line_no"),
    file_col: str = "file",
    time_col: str = "ingested_at",
    uploads: DataFrame | None = None,
) -> DataFrame:
    """Rows of each file's latest upload, one per ``key``.

    Copies of a line within an upload are identical, so any one is kept. The
    semi-join is planned by Catalyst: broadcast when the winner set is small
    at run time (AQE), otherwise a sort-merge join whose ``upload_id``
    partitioning also serves the de-duplication, so the rows are shuffled once.
    """
    kept = latest_copies(landed, file_col, time_col, uploads)
    # An upload has one path, so adding it to the key changes nothing but
    # leaves only fixed-width columns to carry: a hash, not a sort, aggregate.
    return kept.dropDuplicates([*key, file_col])
