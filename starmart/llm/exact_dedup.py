"""Exact deduplication with stateful streaming, using only DataFrame operations.

Two texts are duplicates if they are identical after removing all ASCII whitespace; null is treated as empty. The
longest text in each group is kept. Ties are broken by lowest ID (nulls last), then by file path and row index.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.llm.corpus import null_to_empty, workspace
from starmart.llm.words import WHITESPACE
from starmart.operators.joins import cannot_match, join_skew_aware, may_match
from starmart.session import ROCKSDB_STATE_SETTINGS, defaults
from starmart.storage import files
from starmart.storage.scratch import Scratch, materialize

STATE_STORE_CONF = ROCKSDB_STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Micro-batches are few and large, so release executor memory between them.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # Otherwise RocksDB preallocates megabytes of disk per partition, however small its state is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Type of the ``claim`` sort key. In each duplicate group, the document with the smallest key is kept.
_CANDIDATE_TYPE = "struct<shortness: int, nameless: boolean, doc_id: bigint, locator: struct<file: string, row: bigint>>"
_ARRIVAL_SCHEMA = f"sha256 binary, claim {_CANDIDATE_TYPE}"
_MATCH_SCHEMA = f"digest binary, holder {_CANDIDATE_TYPE}"


def _text_without_whitespace() -> Column:
    """Return ``text`` with all ASCII whitespace removed."""
    return reduce(
        lambda text, char: F.replace(text, F.lit(char)),
        WHITESPACE.decode(),
        null_to_empty("text"),
    )


def _row_locator() -> Column:
    """Return the source file path and row index needed to re-read a row."""
    return F.expr(
        "named_struct('file', _metadata.file_path, 'row', _metadata.row_index)"
    ).alias("locator")


class StreamingDeduplicator:
    """Incrementally deduplicates a growing set of Parquet files, using state that never expires.

    The RocksDB state store contains no text, only each digest with the ID and locator of its canonical document
    (``holder``). A repeated digest is a hit, which counts as a duplicate only after the texts at both locators
    have been compared byte for byte. All data is persisted in ``folder``, so a new instance can resume from it.

    Args:
        source: A Parquet file, or a directory that receives new files. Existing files must not be modified.
        digest_bytes: Length of the SHA-256 prefix kept in state. Smaller values shrink the state without
            affecting the result.
        bytes_per_batch: Approximate input size of a micro-batch, which bounds the work repeated after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest_bytes: int = 16,
        bytes_per_batch: int = 1 << 40,
    ):
        self._spark = spark
        parent, slash, name = source.rstrip("/").rpartition("/")
        # The streaming file source accepts a single file only as a glob pattern.
        self._source = f"{parent}{slash}{{{name}}}"
        self._folder = folder
        self._digest = F.substring("sha256", 1, digest_bytes).alias("digest")
        self._bytes_per_batch = bytes_per_batch

    def catch_up(self) -> None:
        """Ingest the files added since the last call."""
        sort_key = F.struct(
            -F.length(null_to_empty("text")),
            F.isnull("doc_id"),
            "doc_id",
            _row_locator(),
        ).cast(_CANDIDATE_TYPE)
        documents = self._follow(self._source, _DOCUMENT_SCHEMA)
        hashed_docs = documents.select(
            F.unhex(F.sha2(_text_without_whitespace(), 256)).alias("sha256"),
            sort_key.alias("claim"),
        )
        self._drain(
            hashed_docs.writeStream.format("parquet").option(
                "path", f"{self._folder}/arrivals"
            ),
            "arrivals",
        )

        by_digest = self._follow(f"{self._folder}/arrivals", _ARRIVAL_SCHEMA).groupBy(
            self._digest
        )
        state = by_digest.agg(
            F.min("claim").alias("holder"), F.count("*").alias("arrivals")
        )
        with defaults(self._spark, STATE_STORE_CONF):
            self._drain(
                state.writeStream.outputMode("update").foreachBatch(self._record_hits),
                "state",
            )

    def _follow(self, path: str, schema: str) -> DataFrame:
        return (
            self._spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self._bytes_per_batch)
            .parquet(path)
        )

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoints/{checkpoint_name}"
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def _record_hits(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the current ``holder`` of each repeated digest. Replaying a batch only adds duplicate rows."""
        batch_df.filter("arrivals > 1").drop("arrivals").write.parquet(
            f"{self._folder}/hits", mode="append"
        )

    def _arrivals(self) -> DataFrame:
        hashed_docs = self._spark.read.schema(_ARRIVAL_SCHEMA).parquet(
            f"{self._folder}/arrivals"
        )
        return hashed_docs.select("*", "claim.locator", self._digest)

    def _hits(self) -> DataFrame:
        """Return the documents that share a digest, each with that digest's canonical document (``holder``)."""
        files.ensure_directory(self._spark, f"{self._folder}/hits")
        recorded_hits = self._spark.read.schema(_MATCH_SCHEMA).parquet(
            f"{self._folder}/hits"
        )
        canonical_docs = recorded_hits.groupBy("digest").agg(
            F.min("holder").alias("holder")
        )
        return join_skew_aware(
            may_match(self._arrivals(), recorded_hits, "digest"),
            canonical_docs,
            "digest",
        ).drop("sha256")

    def copies(self) -> DataFrame:
        """Return ``locator``, ``keep_id``, ``group_size`` and ``kept`` for the documents that share a digest.

        Only these documents' texts are shuffled. Very large groups are counted with partial aggregation and
        matched to their canonical document in a skew-aware join. Texts that share a digest only through a hash
        collision are grouped by their own content.
        """
        with workspace(self._spark) as scratch:
            hits = scratch.keep(self._hits())
            texts = (
                self._spark.read.schema(_DOCUMENT_SCHEMA)
                .parquet(self._source)
                .select(_row_locator(), "text")
            )
            hits_with_text = hits.join(may_match(texts, hits, "locator"), "locator")
            candidates = scratch.keep(
                hits_with_text.select(
                    "digest",
                    "claim",
                    "holder",
                    _text_without_whitespace().alias("content"),
                )
            )
            canonical_texts = candidates.filter("claim = holder").selectExpr(
                "digest", "content AS held"
            )
            compared = scratch.keep(
                join_skew_aware(candidates, canonical_texts, "digest").selectExpr(
                    "claim",
                    "if(content = held, holder, claim) AS candidate",
                    "struct(digest, nullif(content, held) AS other_content) AS copy_of",
                )
            )
            groups = compared.groupBy("copy_of").agg(
                F.min("candidate").alias("keeper"), F.count("*").alias("size")
            )
            return materialize(
                join_skew_aware(compared, groups, "copy_of").selectExpr(
                    "claim.locator",
                    "keeper.doc_id AS keep_id",
                    "size AS group_size",
                    "claim = keeper AS kept",
                )
            )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every ingested row."""
        ingested = self._arrivals().join(self.copies(), "locator", "left")
        return ingested.selectExpr(
            "claim.doc_id",
            "if(kept IS NULL, claim.doc_id, keep_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(kept, true) AS kept",
            "lower(hex(sha256)) AS text_sha256",
        )


def find_exact_duplicates(
    spark: SparkSession, source: str, digest_bytes: int = 16
) -> DataFrame:
    """Stream the Parquet files at ``source`` through a new deduplicator and return its keep/drop decisions.

    Every row is treated as a document: duplicate rows each get a decision, and exactly one of them is kept. Null,
    empty and whitespace-only texts form one group. Texts are compared in full regardless of length. Empty input
    produces an empty result.
    """
    with workspace(spark) as scratch:
        deduplicator = StreamingDeduplicator(
            spark, source, scratch.new_path(), digest_bytes
        )
        deduplicator.catch_up()
        return materialize(deduplicator.decisions())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` would keep, preserving all columns.

    The stream reads from files, so the rows are first staged in the shared scratch directory.
    """
    spark = docs.sparkSession
    safe_names = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    renamed = docs.toDF(*safe_names)
    source = Scratch(spark).new_path()
    renamed.write.parquet(source, compression="zstd")
    with workspace(spark) as scratch:
        deduplicator = StreamingDeduplicator(spark, source, scratch.new_path())
        deduplicator.catch_up()
        duplicates = deduplicator.copies().filter("NOT kept")
    staged = (
        spark.read.schema(renamed.schema)
        .parquet(source)
        .select(_row_locator(), *safe_names)
    )
    retained = may_match(staged, duplicates, "locator").join(
        duplicates, "locator", "left_anti"
    )
    return (
        cannot_match(staged, duplicates, "locator")
        .unionByName(retained)
        .drop("locator")
        .toDF(*docs.columns)
    )
