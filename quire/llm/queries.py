"""Jobs over a folder of corpus tables: ``documents``, ``benchmark``, ``pages`` and ``conversations``.

Each function takes a session and the folder, applies one operator to the whole
table, and reduces its result to ids, counts and digests that are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import contamination, conversations, copied_words, language, lines, near_duplicates, packing, pages, passages, secrets

# Labelled documents whose id hashes to this remainder never train a model.
FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: CRC-32 of its id's text, modulo 4, is 2."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(FOLDS)) == HELD_OUT_FOLD, F.lit(False))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 4,096 tokens."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.tokenized_pieces(documents, packing.tokenizer_definition())
    return packing.pack_sequences(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, predicted from its text by filters of the documents not held out."""
    documents = read_table(spark, root, "documents")
    filters = language.train_filters(documents.where(~held_out()).select("text", "lang"))
    texts = documents.select("doc_id", held_out().alias("held_out"), "text")
    return language.with_language(texts, filters).select("doc_id", "held_out", "lang_pred", "score")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document inside benchmark phrases, and the items they come from."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.with_benchmark_hits(documents, read_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct("items"))
    found = found.select("doc_id", "n_words", contamination.hit_words().alias("n_hit"), items.alias("items"), "spans")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"), "spans")


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that three or more of them share, as digests and keep bitmaps."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    kept = lines.without_shared_lines(documents)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "kept_runs")


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of their spans, and all spans."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = secrets.with_secrets(documents, secrets.train_character_models(documents)).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == secrets.KINDS.index(kind))).cast("bigint")
    base = F.filter("secrets", lambda x: x["kind"] < secrets.KINDS.index("random"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"), secrets.spans_text(F.col("secrets")).alias("spans"))


def rendered_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that begins no longer one, as training text."""
    return conversations.rendered_conversations(read_table(spark, root, "conversations"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = pages.with_main_text(read_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and whether it stands for it."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"))
    return classes.select("doc_id", "class_id", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes found earlier, and a digest of what is left."""
    left = passages.without_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, x: total + x["end"] - x["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")


def copied_word_sequences(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat 20-word sequences found earlier, and a digest of what is left."""
    left = copied_words.without_copied_words(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
