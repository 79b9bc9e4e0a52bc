"""Jobs over a folder of corpus tables; each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiscope.llm import byte_pairs, decontamination, language, line_runs, long_repeats, mixing, nearest, personal_data, ranked_search, similar_documents, spelling, url_filter, warc
from wifiscope.session import fresh_run_dir
from wifiscope.sources.tables import remove_own_folder, stage_table


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    prototypes = language.learn_prototypes(documents.where(~language.held_out()))
    found = language.identify_languages(documents.select("doc_id", "text"), prototypes)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others, in whole 64ths."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    vectors = embeddings.select("vec_id", nearest.quantized("embedding").alias("vector"))
    return nearest.exact_top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


#: Host, path and verdict of the site rules for crawled pages.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by the site rules and its host's standing."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every crawled page, read the archives back and describe each page's payload from them."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    folder = fresh_run_dir(spark, "archive")
    warc.write_archive(pages.select(F.col("page_id").alias("id"), F.col("url").alias("target"), F.col("html").cast("binary").alias("payload")), folder)
    number = lambda column: F.regexp_extract(column, r"([0-9-]+)$", 1).cast("long")
    read = warc.reassembled(warc.read_records(spark, folder)).select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.col("type").alias("record_type"), number("refers_to").alias("refers_to"),
    )
    found, _ = stage_table(spark, read, "archived")
    remove_own_folder(spark, folder)
    first = found.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("first_bytes"), F.col("payload_digest").alias("first_digest"))
    revisits = found.where("record_type = 'revisit'").join(first, "refers_to", "left")
    revisits = revisits.select("page_id", F.col("first_bytes").alias("payload_bytes"), F.col("first_digest").alias("payload_digest"), "record_type", "refers_to")
    return found.where("record_type <> 'revisit'").unionByName(revisits)


def documents_without_repeated_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of three lines or over 50 words that an earlier place in the corpus holds."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return line_runs.remove_repeated_runs(documents)


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that chains of 75 per cent common five-word shingles connect."""
    return similar_documents.similarity_components(spark.read.parquet(f"{root}/documents.parquet"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains, up to a few replaced words, and where."""
    documents, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return decontamination.benchmark_matches(documents, benchmark)


#: Sources that are bulk crawls; all others are curated.
CRAWLS = ("src0",)
MIXTURE = {
    "domain": {"crawl": 0.4, "curated": 0.6},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}


def mixture(documents: DataFrame) -> DataFrame:
    """Documents at the weights of ``MIXTURE``, sources within a language equally, as many words as there are."""
    domain = F.when(F.col("source").isin(*CRAWLS), "crawl").otherwise("curated")
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(documents, levels, MIXTURE)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a training run reads in which epoch to meet the target weights."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return mixture(documents).select("doc_id", "lang", "source", "epoch")


def documents_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: proven spans counted by kind and hashed, and all spans as text."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    spans = personal_data.personal_spans(documents)
    kinds = personal_data.KINDS
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    listed = F.struct(order.alias("order"), "start", "end", "kind", "proven")
    counts = [F.count_if((F.col("kind") == k) & F.col("proven")).alias(f"n_{k}") for k in kinds]
    found = spans.groupBy("doc_id").agg(*counts, F.array_sort(F.collect_list(listed)).alias("spans"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    every = documents.select("doc_id").join(found, "doc_id", "left").withColumn("spans", F.coalesce("spans", F.array()))
    return every.fillna(0, [f"n_{k}" for k in kinds]).select(
        "doc_id", *(f"n_{k}" for k in kinds),
        F.sha2(joined(F.filter("spans", lambda s: s["proven"])), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def documents_without_long_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that begin more than once in the corpus."""
    found = long_repeats.remove_long_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Words of all documents with the more frequent word that each is likely a misspelling of."""
    return spelling.group_variants(spelling.word_counts(documents))


def tokenized_documents(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text decoded from them.

    ``ranks`` is a local file of token ranks; by default the multilingual one in ``TOKENIZER_DIR``.
    """
    data = byte_pairs.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return documents.select("doc_id", byte_pairs.encoded("text", data).alias("tokens")).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded("tokens", data), 256).alias("decoded_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    documents, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search.best_documents(benchmark, documents)
