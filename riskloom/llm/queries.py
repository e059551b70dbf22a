"""Queries that run the corpus operators with production settings on the tables in a data directory.

Each query takes a Spark session and the directory path. The directory contains `<name>.parquet` for `documents`
(doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id, text), `pages` (page_id, url) and
`embeddings` (vec_id, embedding); a query reads only the tables it needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import settings, url_filter, vector_search
from riskloom.llm.corpus import text_or_empty
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.expressions import total_span_length
from riskloom.llm.language_model import score_texts, train_class_model
from riskloom.llm.repeated_strings import remove_repeated_strings
from riskloom.llm.repeated_units import remove_repeated_units
from riskloom.llm.settings import URL_LIST, read_table
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.toxicity import score_toxicity


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the URL list's verdicts as labels to mine rules for the rest."""
    pages = read_table(spark, data_dir, "pages")
    is_blocked = (
        url_filter.match_list_rule(text_or_empty("url"), URL_LIST)["verdict"]
        == url_filter.BLOCK
    )
    return url_filter.judge_urls(
        pages,
        URL_LIST,
        url_filter.mine_rules(pages.select("url", is_blocked.alias("blocked"))),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and sentence sequences seen earlier in the corpus, and report each document's removed spans."""
    return remove_repeated_units(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("removed").cast("long").alias("n_spans"),
        total_span_length(F.col("removed")).alias("n_removed_chars"),
        _format_spans(F.col("removed"), "start", "end").alias("removed_spans"),
        "text",
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and report each document's removed byte spans.

    The digest covers the remaining bytes. In `text`, any partially removed character is replaced with U+FFFD.
    Repeated passages of over 50 words are also reported as spans of the input, even if too short to be removed.
    """
    return remove_repeated_strings(
        read_table(spark, data_dir, "documents"), passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        _format_spans(F.col("removed"), "start", "end").alias("removed_spans"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        total_span_length(F.col("passages")).alias("n_passage_bytes"),
        _format_spans(F.col("passages"), "start", "end").alias("passage_spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate group (Hamming distance up to 4)."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample training documents and their epochs to match the domain, language and source weights."""
    samples = settings.sample_balanced_mixture(read_table(spark, data_dir, "documents"))
    leaf_columns = (
        F.col("leaf")[depth].alias(name)
        for depth, name in enumerate(("domain", "lang", "source"))
    )
    return samples.select(
        "doc_id",
        *leaf_columns,
        "quota",
        "epoch",
        "n_tokens",
        "token_offset",
        "tokens_taken"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches among all embeddings for each embedding whose ID is divisible by 20.

    Components are quantized in steps of 1/64.
    """
    components = F.col("embedding").cast("array<double>")
    quantized = F.transform(
        components, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 64))
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    return vector_search.search(
        vector_search.build_index(vectors),
        vectors.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and return a digest of the matching item IDs."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        total_span_length(F.col("hits")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. A quarter of the labels are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, settings.build_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (
        (F.col("score") >= settings.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", settings.label_is_held_out().alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and class-based log10 probabilities. 10% are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = settings.in_fold(10, 0)
    model = train_class_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.token_count).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )
