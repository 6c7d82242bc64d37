"""Models that relate low review scores to delivery performance and review text."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, exp, expr, lit, regexp_extract_all

from feirascope.functions.measures import is_low_score
from feirascope.functions.text import fold_case_and_accents
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.models.linear import LinearModel
from feirascope.operators.delivery import delivery_facts
from feirascope.sources.scratch import materialize

_NUM_HASH_FEATURES = 2**16
# Matches a word in any script, a number, or a symbol such as an emoji.
_TOKEN_PATTERN = r"\p{L}+|\p{N}+|\p{So}"


def fit_low_score_regression(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Fit an unregularised logistic regression of low scores on lateness and delivery days.

    Every scored review row of a delivered order is a training example. Identical examples are
    aggregated into one weighted row, which gives the same fit from fewer rows.
    """
    examples = materialize(
        reviews.filter("review_score IS NOT NULL")
        .join(delivery_facts(orders), "order_id")
        .groupBy(
            is_low_score().cast("int").alias("label"),
            expr("int(is_late) AS is_late"),
            "delivery_days",
        )
        .agg(count("*").alias("weight"))
    )
    model = LinearModel.fit(examples, ["is_late", "delivery_days"], "binomial")
    num_examples = examples.selectExpr("coalesce(sum(weight), 0)").scalar()
    return model.as_table(reviews.sparkSession).withColumns(
        {"odds_ratio": exp("coefficient"), "examples": num_examples}
    )


def predict_low_score_from_text(
    reviews: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Predict the probability of a low score for each comment written after the cutoff.

    Trains a logistic regression on comments up to the cutoff, using binary unigram and bigram features.
    Bigrams capture negation ("nao atrasou" vs. "atrasou"). Feature hashing keeps the model size fixed.
    """
    text = fold_case_and_accents(
        "concat_ws(' ', review_comment_title, review_comment_message)"
    )
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, following) -> concat_ws(' ', word, following))"
    terms = (
        reviews.dropna(subset=["review_comment_message", "review_creation_date"])
        # Tokenising costs far more than a shuffle, so its parallelism should not depend on the input splits.
        .hint("rebalance")
        .withColumns(
            {
                "is_low": is_low_score(),
                "words": regexp_extract_all(expr(text), lit(_TOKEN_PATTERN), 0),
            }
        )
        .selectExpr(
            "review_id",
            "order_id",
            "is_low",
            "review_creation_date",
            f"concat(words, {bigrams}) AS terms",
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    is_training = f"review_creation_date < TIMESTAMP_NTZ '{holdout.first_month}'"
    comments = hashing_tf.transform(terms)
    train_df = materialize(
        comments.filter(f"{is_training} AND is_low IS NOT NULL").selectExpr(
            "double(is_low) AS label", "features"
        )
    )
    test_df = comments.filter(f"NOT ({is_training})")

    base_rate = train_df.selectExpr("avg(label)").first()[0]
    if base_rate in (None, 0, 1):
        predictions = test_df.withColumn(
            "low_probability", lit(0.5 if base_rate is None else base_rate)
        )
    else:
        model = LogisticRegression(
            regParam=2e-3, standardization=False, maxIter=30
        ).fit(train_df)
        predictions = model.transform(test_df).withColumn(
            "low_probability", vector_to_array("probability")[1]
        )
    return predictions.select("review_id", "order_id", "low_probability", "is_low")
