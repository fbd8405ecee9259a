"""End-to-end jobs over a folder of click tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``train_clicks``, ``test_clicks``, ``landed_lines``, ``training_runs``,
``saved_centres``, ``saved_weights``, one parquet each) and returns a
DataFrame. Jobs that write files put them under the session's checkpoint
folder unless given a path.
"""
