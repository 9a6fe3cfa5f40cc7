"""Building blocks for preparing language-model training data.

Search over embeddings, decontamination, main-text extraction, language
identification, source mixing, language-model and toxicity scoring,
repeated-passage removal, web archives and near-duplicate classes. Each
operator takes and returns DataFrames; `queries` applies them to a folder
of tables.
"""
