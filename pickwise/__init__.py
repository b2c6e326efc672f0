"""pickwise: personalised form suggestions on Spark.

From stored picklist responses, login headers, form saves and request logs,
pickwise keeps each user's selection history, ranks autocomplete candidates by
habit and character n-gram TF-IDF similarity, and predicts the remaining
fields of a partly filled form. Every operator is a function from DataFrames
to DataFrames, so a whole table (or stream) of requests is answered at once.
"""

__version__ = "0.1.0"
