"""Recommenders that are fitted once and then generate recommendations for readers in batch.

Each has a ``recommend`` method that takes a DataFrame of queries: one row per user, with user_id
and the number of recommendations k. The result has user_id, rank, document_id and title, plus
recommender-specific columns that explain the ranking.
"""
