"""Incremental load of landing files into the raw table, as a file stream.

The file source remembers every file it has taken in its checkpoint, by
path, so each file is loaded once across runs: a rerun adds nothing, a file
rewritten under a logged name is ignored, and a copy under a new name loads
again (the typed table then flags its rows as duplicates). Files are never
skipped for being old: the source's age limit is set far beyond any
retention. Raw rows, log rows and quarantined lines of one micro-batch are
one commit of the file sink. A micro-batch takes very many files, as they are
small and every batch goes through the list of all files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.landing import SUFFIX, TOPIC, is_complete_json, non_empty_lines, relative_key
from ledgerflow.sources.raw_store import LOG, QUARANTINE, RAW, STORE_COLUMNS, STREAM

NEVER_TOO_OLD = "36500d"


def ingest_landing(spark: SparkSession, landing_root: str, store_path: str, checkpoint: str,
                   name_contains: str = TOPIC, suffix: str = SUFFIX,
                   max_files_per_trigger: int = 100_000) -> StreamingQuery:
    """Start an ``availableNow`` query loading new landing files into the store
    (same layout as :class:`ledgerflow.sources.raw_store.RawStore`)."""
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*" + suffix)
        .option("maxFileAge", NEVER_TOO_OLD)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(landing_root)
        .select(
            relative_key(F.col("_metadata.file_path"), landing_root).alias("object_key"),
            F.col("value").alias("body"),
        )
        .where(F.col("object_key").contains(name_contains) & F.col("object_key").endswith(suffix))
    )
    # Place 0 is the file's log row, so that each file is read once.
    entries = F.concat(F.array(F.lit(None).cast("string")), non_empty_lines(F.col("body")))
    place = F.col("_place").cast("bigint")
    rows = files.select(
        F.col("object_key").alias("file_name"), F.posexplode(entries).alias("_place", "raw_payload"),
    ).withColumns({
        "line_no": F.when(place > 0, place),
        "loaded_at": F.current_timestamp().cast("timestamp_ntz"),
        "record_kind": F.when(place == 0, F.lit(LOG)).when(is_complete_json(F.col("raw_payload")), F.lit(RAW))
        .otherwise(F.lit(QUARANTINE)),
    })
    return (
        rows.select(*STORE_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy("record_kind")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(f"{store_path.rstrip('/')}/{STREAM}")
    )
