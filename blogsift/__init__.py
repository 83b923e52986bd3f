"""blogsift: spam classification of blog posts and short messages on Spark DataFrames.

The package reads part-of-speech-tagged token tables, a URL registry per job, labelled
message lines and sentences; it rebuilds documents, hashes their terms into fixed-width
buckets, computes TF-IDF, trains and applies Naive Bayes and logistic regression
classifiers, and records verdicts in a prediction log.  Every step is a DataFrame
transformation, so work is partitioned by Spark; only model-sized data (one value per
class and bucket) is brought to the driver.
"""

__version__ = "0.1.0"
