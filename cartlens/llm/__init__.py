"""Training-data preparation for language models on a documents table.

Each module holds one operator over a DataFrame of documents; ``jobs`` applies
them to a folder of tables with production parameters.
"""
