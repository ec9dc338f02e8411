"""Turn raw documents into packed training data: filter toxic text, deduplicate, mask secrets and pack sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the
last preserve the input columns, whatever their names, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import in_fold, read_table
from starmart.llm.exact_dedup import drop_exact_duplicates
from starmart.llm.jaccard_join import drop_near_duplicates
from starmart.llm.packing import SequencePacker
from starmart.llm.queries import PACKING_TOKENIZER, TOXICITY_THRESHOLD
from starmart.llm.secret_scan import mask_secrets
from starmart.llm.tokenization import resolve_tokenizer_path
from starmart.llm.toxicity import ToxicityClassifier
from starmart.storage.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. One third of the labels is held out so the filter can be evaluated.

    Null and empty texts get the lowest score, and duplicate rows are either all kept or all dropped.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(3, 1))
    return ToxicityClassifier(docs, train_labels).drop_toxic(docs, TOXICITY_THRESHOLD)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts are treated as duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs, words=5, percent=80)


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets without dropping rows. ``n_chars`` is recomputed for modified texts."""
    return mask_secrets(docs, length_column="n_chars")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 2,048-token sequence.

    A null or empty text yields only the EOS token. ``SequencePacker.sequences`` assembles the chunks into padded rows.
    """
    packer = SequencePacker(
        resolve_tokenizer_path(PACKING_TOKENIZER), capacity=2048, end_id=1
    )
    return packer.place(packer.cut(docs)).withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("secret_scan", with_secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
