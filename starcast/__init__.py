"""starcast: star-rating analytics and models for product reviews on Spark.

The package turns raw review and product data into per-review features
(product popularity, product mean, a product mean corrected for each
reviewer's harshness, price and the reviewer's own mean), scales and splits
them, fits linear (genetic search, gradient-descent ridge) and decision-tree
rating models, and reports star errors in and out of sample. Every step is a
Spark DataFrame plan; only statistics and model parameters reach the driver.

Layout:

* ``sources``   - readers for the review and product tables and raw JSON feeds, and sinks.
* ``functions`` - column expressions shared by all jobs (defaults, stars, split hash).
* ``operators`` - DataFrame -> DataFrame building blocks (aggregates, joins, scaling, models).
* ``plans``     - runnable jobs ``(spark, folder) -> DataFrame`` that wire the operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

FEATURES = (
    "item_review_count",
    "item_mean_rating",
    "item_adjusted_rating",
    "price",
    "user_mean_rating",
)
"""The five model features, in the fixed order every linear model uses."""

LABEL = "rating"
