"""The corpus operators applied to a folder of tables, each over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    contamination,
    exact,
    language,
    licenses,
    packing,
    passages,
    quality,
    secrets,
    segmentation,
    simhash,
    toxicity,
    whitening,
)
from tidemark.llm.sampling import sample_per_class

LABELLED_PER_CLASS = 5000


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _held_out() -> Column:
    """A fifth of the documents, chosen by their id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document packed into training sequences of 4,096 tokens; one row per piece."""
    return packing.pack(_table(spark, tables, "documents")).drop("ids")


def segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """The three best ways to cut each document into pieces, with checksums of the pieces and of the text they decode to."""
    docs = _table(spark, tables, "documents")
    found = segmentation.encode(docs.select("doc_id", "text"), with_text=True)
    sums = F.crc32("ids").alias("ids_crc32"), F.crc32("decoded").alias("text_crc32")
    return found.select("doc_id", "rank", "score", "n_pieces", *sums)


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Every candidate for a secret in the documents, with the forest's verdict."""
    docs = _table(spark, tables, "documents")
    words = secrets.common_words(docs)
    return secrets.scan(docs, secrets.train(secrets.labelled_findings(docs, words)), words)


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another's text, and which row of each group stays."""
    marks = exact.mark_duplicates(_table(spark, tables, "documents"))
    return marks.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat earlier passages of 20 words or more, and a digest of the rest."""
    cleaned = passages.remove_repeats(_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of each document and the component of close fingerprints it is in."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements and failed rules of each document, and the standard policy's verdict."""
    entries = quality.ledger(_table(spark, tables, "documents"))
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(F.col("failed"), quality.BASE)).alias("base_failed"),
        quality.passes(F.col("failed"), quality.STANDARD).alias("kept"),
        "failed",
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from the documents that are not held out."""
    docs = _table(spark, tables, "documents")
    model = language.train(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), language.predict(docs, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents that are not held out."""
    docs = _table(spark, tables, "documents")
    labels = _table(spark, tables, "labels").where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    chosen = sample_per_class(labels, "label", F.col("doc_id"), LABELLED_PER_CLASS)
    # At most about twice LABELLED_PER_CLASS ids, so they fit a broadcast.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # All of them are used: the share that each stands for is known from the ids.
    model = toxicity.train(labelled, per_class=2 * LABELLED_PER_CLASS, weight_col="weight")
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.score(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices of each document: exact phrases, and whole notices found by their word pairs."""
    found = licenses.find_notices(_table(spark, tables, "documents"))
    phrases = F.filter("places", lambda p: p["exact"])
    starts = F.transform(phrases, lambda p: p["first_word"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding along the 16 leading principal components, scaled to unit variance; one row per component."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", whitening.on_grid(F.col("embedding")).alias("vector"))
    found = whitening.whiten(vectors, components=16)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return found.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "part.whitened",
        "part.explained",
        "identity_error",
    )


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document also stand in benchmark items, in passages of ten words or whole shorter items."""
    found = contamination.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    items = F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
