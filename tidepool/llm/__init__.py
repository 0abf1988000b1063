"""Operations for preparing language-model training data: tokens, near
duplicates, toxicity, mixing, fingerprints, vector search, URL lists and WARC.

``tidepool.llm.jobs`` holds ready-to-run jobs over a folder of tables; the
other modules hold the operators, which take and return DataFrames.
"""
