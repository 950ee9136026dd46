"""Queries that run each corpus operator on a directory of tables with production settings."""

from __future__ import annotations

import os
from collections.abc import Sequence
from hashlib import sha256
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.llm import (
    centroids,
    jaccard,
    language_model,
    mixing,
    neighbours,
    pieces,
    quality,
    repeats,
    simhash,
    token_store,
    toxicity,
    urls,
    whitening,
)
from lowrank.llm.frames import stored, text_or_empty, word_count
from lowrank.operators.frames import with_column_evaluated_once
from lowrank.operators.rows import complete_rows
from lowrank.plans.inputs import is_complete_sql
from lowrank.session import make_unique_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2

# Fifty four-letter words, so repeated passages over fifty words are removed but single sentences are kept.
PASSAGE_BYTES = 250

URL_RULES = (
    (urls.ALLOW, "org/"),
    (urls.BLOCK, "example.org/es/"),
    (urls.BLOCK, "example.org/en/1"),
    (urls.ALLOW, "com/fr/"),
    (urls.BLOCK, "com/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def alternating_weights(sources: Sequence[mixing.Source]) -> list[int]:
    """Return one weight per source, cycling through 5, 2, 1 in source name order."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity (0 harmless, 1 mild, 2 severe) with a model trained on the binary labels."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return toxicity.score_severity(
        docs, toxicity.fit_severity(docs, labels, split_top_grade=True)
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard.jaccard_components(
        read_table(spark, sf_dir, "documents"), shingle_words=3, similarity=0.9
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by URL. Pages matched by ``URL_RULES`` serve as labels to mine rules for the rest."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    rule_matches = stored(
        urls.match_listed_rules(pages, urls.create_rules_df(spark, URL_RULES))
    )
    return urls.classify_urls(
        pages, rule_matches, urls.mine_block_rules(rule_matches)
    ).drop("url")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC, then read back each document's offset, token count and checksum."""
    path = make_unique_path(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    token_store.write_token_store(
        docs, path, tokenizer_file(BYTE_LEVEL_TOKENIZER), END_OF_DOCUMENT_ID
    )
    tokens_df = token_store.read_token_store(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", token_store.ids_crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    result = language_model.score_documents(
        read_table(spark, sf_dir, "documents"), ~is_held_out.eqNullSafe(True)
    )
    return result.scores.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(result.size.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "left_out_score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report per-document removal counts and a digest of the remaining bytes.

    Many passages of just over fifty words are shorter than 400 bytes, so ``n_passage_bytes``, ``spans``
    and the cleaned ``text`` use the ``PASSAGE_BYTES`` threshold, which removes a superset of those bytes.
    """
    settings = {
        "long": repeats.RepeatSettings(400),
        "passages": repeats.RepeatSettings(PASSAGE_BYTES, whole_characters=True),
    }
    return repeats.find_repeats_at(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), settings
    ).select(
        "doc_id",
        "long.n_bytes",
        "long.n_removed",
        F.size("long.spans").cast("bigint").alias("n_spans"),
        F.sha2("long.kept", 256).alias("kept_sha256"),
        F.col("passages.n_removed").alias("n_passage_bytes"),
        "passages.spans",
        F.col("passages.kept").cast("string").alias("text"),
    )


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and report whether both libraries agree and the ids round-trip."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs, tokenizer_file(PIECE_MODEL))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search for the ten nearest neighbours of each embedding whose id is a multiple of 100, excluding itself."""
    vectors = read_table(spark, sf_dir, "embeddings")
    neighbours_df = neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a corpus-sized mix and report each document's sampled word count and the locations of its ``copies``."""
    size = word_count(text_or_empty()).alias("size")
    row_id = F.monotonically_increasing_id().alias("row")
    sizes = stored(
        read_table(spark, sf_dir, "documents").select("doc_id", "source", size, row_id)
    )
    mix = mixing.mix_sources(sizes, alternating_weights, size=F.col("size"))
    copies = F.sort_array(F.collect_list(F.struct("shard", "position", "block"))).alias(
        "copies"
    )
    sampled_df = mix.documents.groupBy("row").agg(F.sum("size").alias("taken"), copies)
    return (
        sizes.join(sampled_df, "row", "left")
        .withColumns(
            {
                "taken": F.coalesce("taken", F.lit(0)),
                "copies": F.coalesce("copies", F.array()),
            }
        )
        .join(
            F.broadcast(mix.targets), sizes["source"].eqNullSafe(mix.targets["source"])
        )
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            sizes["source"],
            "copies",
        )
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds for its language and source."""
    metrics_df = stored(
        quality.measure_quality(read_table(spark, sf_dir, "documents")).drop("text")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.apply_quality_thresholds(metrics_df).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_signals"
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means (k=40, five iterations) and return each embedding's cluster, the inertias and a centroid digest."""
    vectors = read_table(spark, sf_dir, "embeddings")
    model = centroids.fit_centroids(
        vectors, centroids.Grid(width=64, scale=256), 40, steps=5, seed=2
    )
    assignments = stored(centroids.assign_clusters(vectors, model).drop("embedding"))
    clusters = stored(
        centroids.describe_clusters(assignments, model).select("cluster", "inertia")
    )
    total_inertia = clusters.agg(centroids.exact_sum("inertia")).first()[0]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in model.points
    ]
    return assignments.join(F.broadcast(clusters), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total_inertia).cast("bigint").alias("inertia"),
        F.get(F.lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )


def _assignment_sql(step: int) -> str:
    return f"""
assigned_{step} AS MATERIALIZED (
    SELECT vec_id, point, cluster,
           list_sum(list_transform(point, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
    FROM points, centroids_{step} QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
), sums_{step} AS (
    SELECT cluster, i, sum(point[i]) AS total, count(*) AS n
    FROM assigned_{step}, range(1, 65) AS places(i) GROUP BY ALL
), centroids_{step + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid FROM centroids_{step} LEFT JOIN (
        SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY i) AS moved
        FROM sums_{step} GROUP BY cluster
    ) USING (cluster)
)"""


EMBEDDING_CLUSTERS_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS point,
           row_number() OVER (ORDER BY sha256('2:' || vec_id), embedding) - 1 AS row_no
    FROM embeddings WHERE {is_complete_sql("embedding", 64)}
), centroids_0 AS (
    SELECT row_no::INT AS cluster, point AS centroid FROM points WHERE row_no < 40
), {",".join(map(_assignment_sql, range(6)))}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_5 JOIN centroids_5 USING (cluster)"""


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top eight whitened components of each embedding, after quantizing it with a large offset.

    ``deviation`` is exactly n^2 times the vector's squared distance from the mean, or null on
    ``bigint`` overflow. ``identity_error`` is measured on the returned components.
    """
    embeddings = read_table(spark, sf_dir, "embeddings")
    width = whitening.most_common_width(embeddings)
    vectors = with_column_evaluated_once(
        embeddings, "embedding", F.transform("embedding", _on_offset_grid)
    )
    model = whitening.fit_whitening(vectors, n_components=8, width=width)
    deviation = _scaled_deviation(
        complete_rows(vectors, width, "embedding"), model.n_rows
    ).alias("deviation")
    whitened_df = stored(
        whitening.whiten(vectors, model).select("vec_id", deviation, "whitened")
    )
    error = whitening.identity_error(whitened_df, len(model.variances))
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(model.n_rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained), "index").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _on_offset_grid(entry: Column) -> Column:
    """Quantize to floor(1024 * entry) + 100000. Values that do not fit a ``bigint`` become null, excluding the vector."""
    return F.when(
        F.abs(entry) < 2.0**53, F.floor(1024 * entry.cast("double")) + 100_000
    )


def _scaled_deviation(vectors: DataFrame, n_rows: int) -> Column:
    """Sum (n * x - S)^2 over the elements x of an integer ``embedding``, where S is that dimension's sum over ``vectors``."""
    elements_df = vectors.select(F.posexplode("embedding").alias("index", "x"))
    totals = sorted(elements_df.groupBy("index").agg(F.try_sum("x")).collect())
    sums = F.array(*(F.lit(total).cast("bigint") for _, total in totals)).cast(
        "array<bigint>"
    )
    diffs = F.zip_with(
        "embedding",
        sums,
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n_rows)), total),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("bigint"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles, and its group at a Hamming distance threshold of 3."""
    components = simhash.simhash_components(
        read_table(spark, sf_dir, "documents"), shingle_words=3, radius=3
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
