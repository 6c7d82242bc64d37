"""Complaint topic extraction by spectral clustering of word co-occurrences.

Comments are too short for topic models such as LDA, which tend to converge on stock phrases. The
leading eigenvectors of the word co-occurrence matrix give broad topics and are deterministic.
The matrix is never materialized: multiplication by it aggregates from words to comments and back,
so the full vocabulary is used and only small matrices, a few values per topic, are collected.

Spark estimates the size of the exploded words from the compressed source comments and would broadcast
them. Every join with them therefore has a strategy hint, and the vocabulary is broadcast only if small.
"""

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    from_json,
    lit,
    posexplode,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from feirascope.functions.dates import month_start
from feirascope.functions.measures import is_low_score
from feirascope.functions.text import fold_case_and_accents, sql_string
from feirascope.operators.ranking import top_k
from feirascope.operators.reshaping import create_empty_df, union_by_name
from feirascope.sources.scratch import materialize

UNASSIGNED = 0
_WORDS_PER_LABEL = 6
# Oversampling: extra vectors beyond one per topic, to speed up convergence.
_SPARE_VECTORS = 7
# Convergence tolerance for each eigenvector's residual, relative to its eigenvalue. If the iteration limit
# is reached first, the eigenvalues are so close that any linear combination of their vectors is equally good.
_RESIDUAL = 0.05
_MAX_ITERATIONS = 40
# Minimum affinity for assigning a word to a topic, relative to that of the topic's anchor word.
_LEAST_LEANING = 0.1
# Larger vocabularies use a sort-merge join. This many words and their vectors take tens of megabytes.
_MAX_BROADCAST_WORDS = 200_000


def complaint_topics(reviews: DataFrame, topics: int = 5) -> DataFrame:
    """Return `top_words`, `reviews` and `topic_share` per month and topic of the low-score comments.

    Each comment, including its title, is split proportionally across the topics of its words. `topic_share`
    is a topic's mean proportion over the month's comments, and `reviews` counts those where it is dominant.
    Comments with no topic words, such as blank ones, go to the `UNASSIGNED` topic, which has no top
    words. Undated comments have a null month, so every comment is counted exactly once.
    """
    complaints = materialize(_tokenize_complaints(reviews))
    comments = complaints.filter("size(words) > 0").drop("month")
    degrees = materialize(
        _explode_words(comments).groupBy("word").agg(F.count("*").alias("degree"))
    )
    join_hint = "broadcast" if degrees.count() <= _MAX_BROADCAST_WORDS else "merge"
    word_topics = materialize(_assign_word_topics(comments, degrees, topics, join_hint))
    comment_topics = _explode_words(comments).join(word_topics.hint(join_hint), "word")

    topic_counts_sql = ", ".join(
        f"count_if(topic_id = {topic_id})" for topic_id in range(1, topics + 1)
    )
    topic_counts = (
        union_by_name(
            [complaints.drop("words"), comment_topics.select("comment", "topic_id")]
        )
        .groupBy("comment")
        .agg(
            F.max("month").alias("month"),
            expr(f"array(bigint(count(topic_id) = 0), {topic_counts_sql}) AS hits"),
        )
    )
    label_sql = "array_join(sort_array(collect_list(struct(rank, word))).word, ', ') AS top_words"
    labels = (
        top_k(word_topics, "degree", "word", _WORDS_PER_LABEL, ["topic_id"])
        .groupBy("topic_id")
        .agg(expr(label_sql))
    )
    return (
        topic_counts.selectExpr(
            "month",
            "array_position(hits, array_max(hits)) - 1 AS main_topic",
            "aggregate(hits, 0L, (sum, n) -> sum + n) AS all_hits",
            "posexplode(hits) AS (topic_id, topic_hits)",
        )
        .groupBy("month", "topic_id")
        .agg(
            expr("count_if(topic_id = main_topic) AS reviews"),
            expr("avg(topic_hits / all_hits) AS topic_share"),
        )
        .join(labels, "topic_id", "left")
        .filter("top_words IS NOT NULL OR reviews > 0")
        .select("month", "topic_id", "top_words", "reviews", "topic_share")
    )


def _tokenize_complaints(reviews: DataFrame) -> DataFrame:
    """Return each distinct low-score `comment` as a hash, with its `month` and unique `words`, minus stop words."""

    def tokenize(text: str) -> str:
        return rf"regexp_extract_all({fold_case_and_accents(text)}, r'[\p{{L}}\p{{N}}]+', 0)"

    stop_words = tokenize(
        sql_string(" ".join(StopWordsRemover.loadDefaultStopWords("portuguese")))
    )
    text_cols = ["review_comment_title", "review_comment_message"]
    return (
        reviews.filter(is_low_score())
        .dropna(how="all", subset=text_cols)
        .select(
            "review_id",
            concat_ws(" ", *text_cols).alias("text"),
            month_start("review_creation_date").alias("month"),
        )
        .distinct()
        .selectExpr(
            "unhex(md5(to_json(struct(review_id, text, month)))) AS comment",
            "month",
            f"array_except({tokenize('text')}, {stop_words}) AS words",
        )
    )


def _explode_words(comments: DataFrame) -> DataFrame:
    """Return one row per comment and word, weighted by 1 / word count so long comments do not dominate."""
    return comments.selectExpr(
        "comment", "1 / size(words) AS weight", "explode(words) word"
    )


def _assign_word_topics(
    comments: DataFrame, degrees: DataFrame, topics: int, join_hint: str
) -> DataFrame:
    """Return the words assigned to a topic by the pivoted-QR method of Damle, Minden and Ying (2019)."""
    mean_degree = degrees.agg(avg("degree")).first()[0]
    if mean_degree is None:
        return create_empty_df(
            comments.sparkSession, "word STRING, degree BIGINT, topic_id INT"
        )
    # Regularise with the mean degree so that rare words, especially typos, do not form their own topics.
    scaled = degrees.withColumn("scale", 1 / sqrt(col("degree") + mean_degree))
    words, num_vectors = _compute_eigenvectors(comments, scaled, topics, join_hint)

    anchors, projector = [], np.eye(num_vectors)
    for _ in range(num_vectors):
        squared_norm = aggregate(
            _vector_matrix_product("vector", projector),
            lit(0.0),
            lambda acc, x: acc + x * x,
        )
        anchors.append(words.orderBy(F.round(squared_norm, 12).desc(), "word").first())
        pivot = np.array(anchors[-1].vector) @ projector
        projector -= np.outer(pivot, pivot) / (pivot @ pivot)
    anchors.sort(key=lambda anchor: (-anchor.degree, anchor.word))
    u, _, vt = np.linalg.svd(np.array([anchor.vector for anchor in anchors]).T)
    # Within a topic, a word's loading is proportional to its scaled degree.
    anchor_affinities = lit(
        [
            float(np.linalg.norm(anchor.vector)) / (anchor.degree * anchor.scale)
            for anchor in anchors
        ]
    )
    affinity = array_max("loadings") / (col("degree") * col("scale"))
    return (
        words.withColumn("loadings", _vector_matrix_product("vector", u @ vt))
        .withColumn(
            "topic_id", expr("int(array_position(loadings, array_max(loadings)))")
        )
        .filter(
            affinity >= _LEAST_LEANING * element_at(anchor_affinities, col("topic_id"))
        )
        .select("word", "degree", "topic_id")
    )


def _compute_eigenvectors(
    comments: DataFrame, words: DataFrame, count: int, join_hint: str
) -> tuple[DataFrame, int]:
    """Return the words with their leading eigenvector components in `vector`, and the number of eigenvectors.

    Uses randomly initialised subspace iteration. Returns fewer than `count` if the matrix rank is lower.
    """
    dim = count + _SPARE_VECTORS
    words = words.withColumn(
        "vector", array(*(xxhash64("word", lit(i)) / 2.0**63 for i in range(dim)))
    )
    for iteration in range(_MAX_ITERATIONS):
        multiplied = materialize(
            _multiply_by_cooccurrence(comments, words, dim, join_hint)
        )
        entries = multiplied.select(
            "image", posexplode(concat("vector", "image")).alias("row", "entry")
        )
        inner_products = sorted(
            entries.groupBy("row").agg(_weighted_sum("image", "entry", dim)).collect()
        )
        projected, gram = np.split(
            np.array([values for _, values in inner_products]), 2
        )
        gram_eigvals, gram_eigvecs = np.linalg.eigh(gram)
        nonzero_idx = np.flatnonzero(gram_eigvals > 1e-10 * gram_eigvals[-1])[::-1]
        basis, dim = gram_eigvecs[:, nonzero_idx] / np.sqrt(
            gram_eigvals[nonzero_idx]
        ), len(nonzero_idx)
        words = multiplied.withColumn(
            "vector", _vector_matrix_product("image", basis)
        ).drop("image")

        eigvals, eigvecs = np.linalg.eigh(projected)
        squared_residuals = ((gram @ eigvecs) * eigvecs).sum(axis=0) - eigvals**2
        if (
            iteration
            and (squared_residuals <= (_RESIDUAL * eigvals) ** 2)[-count:].all()
        ):
            break
    return materialize(words.withColumn("vector", F.slice("vector", 1, count))), min(
        count, dim
    )


def _multiply_by_cooccurrence(
    comments: DataFrame, words: DataFrame, dim: int, join_hint: str
) -> DataFrame:
    """Multiply the word vectors by the scaled co-occurrence matrix and add the result as `image`."""
    words = words.hint(join_hint)
    occurrences = (
        _explode_words(comments)
        .join(words, "word")
        .withColumn("weight", col("weight") * col("scale"))
    )
    comment_totals = occurrences.groupBy("comment").agg(
        _weighted_sum("vector", "weight", dim).alias("total")
    )
    contributions = comments.join(comment_totals.hint("merge"), "comment").selectExpr(
        "total", "explode(words) word"
    )
    word_totals = contributions.groupBy("word").agg(
        _weighted_sum("total", "1", dim).alias("image")
    )
    return words.join(word_totals, "word").withColumn(
        "image", expr("transform(image, x -> x * scale)")
    )


def _weighted_sum(vector: str, weight: str, dim: int) -> Column:
    return expr(
        f"array({', '.join(f'sum({weight} * {vector}[{i}])' for i in range(dim))})"
    )


def _vector_matrix_product(vector: str, matrix: np.ndarray) -> Column:
    """Multiply a row vector by a small matrix."""

    def dot(column: Column) -> Column:
        return aggregate(
            zip_with(vector, column, lambda x, y: x * y),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    return transform(
        from_json(lit(str(matrix.T.tolist())), "array<array<double>>"), dot
    )
