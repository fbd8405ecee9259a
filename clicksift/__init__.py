"""clicksift: ad-click attribution analytics on Spark DataFrames.

Reads click logs, derives time features, deduplicates, assigns k-means time
segments, trains and validates five binary classifiers that predict whether
a click leads to an app download, stores the models and scores click files,
upload folders and streams of uploads. All work runs as Spark jobs.
"""

__version__ = "0.1.0"
