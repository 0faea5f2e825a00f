"""Training-data preparation on Spark: filtering, de-duplication, extraction, tokenizing and sharding.

Every operator takes and returns DataFrames. The DataFrame functions do the
partitioning and the shuffles; where a step needs Python (tokenizing, parsing
HTML, MinHash signatures) it runs on Arrow batches inside the tasks.
:mod:`flowlake.llm.queries` applies each operator to a folder of tables.
"""
