"""Preparing text corpora for training language models: cleaning, filtering,
deduplication, tokenisation, packing, scoring and vector search.

Every operator takes DataFrames and returns DataFrames; each module's job
function takes (spark, folder of tables) and applies its operator to a whole
table.
"""
