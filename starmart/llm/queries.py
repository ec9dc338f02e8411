"""Predefined jobs for a corpus directory of Parquet tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import in_fold, read_table, table_path
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.html_extraction import extract_main_text
from starmart.llm.jaccard_join import find_near_duplicate_groups
from starmart.llm.lm_scoring import LanguageModel
from starmart.llm.packing import SequencePacker
from starmart.llm.secret_scan import PATTERN_RULES, find_secret_spans
from starmart.llm.substring_dedup import remove_repeated_passages
from starmart.llm.tokenization import resolve_tokenizer_path
from starmart.llm.top_k import quantize, top_k
from starmart.llm.toxicity import ToxicityClassifier
from starmart.llm.unigram import UnigramCodec, read_vocabulary

PACKING_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(spark, table_path(data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words, returning each document's word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on the corpus, holding out one of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    scores = LanguageModel(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for 2,048-token sequences: each piece's position and a checksum of its token ids."""
    packer = SequencePacker(
        resolve_tokenizer_path(PACKING_TOKENIZER), capacity=2048, end_id=1
    )
    pieces = packer.cut(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packer.place(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "group")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels when training the classifier."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    classifier = ToxicityClassifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    codec = UnigramCodec(read_vocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL)))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode_checked("text").alias("pieces")
    )
    return encoded.selectExpr(
        "doc_id",
        "pieces.ids",
        "bigint(size(pieces.ids)) AS n_tokens",
        "pieces.round_trip",
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and a hash of the spans matched by pattern rules."""
    findings = read_table(spark, data_dir, "documents").select(
        "doc_id", find_secret_spans("text").alias("spans")
    )
    kinds = [rule.kind for rule in PATTERN_RULES]
    return findings.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words=5, percent=80
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")
