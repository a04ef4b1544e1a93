"""Preparation of text corpora for language-model training.

Each module holds one operator. All of them read whole texts, accept null and
repeated rows, and keep intermediate tables in the cluster's shared checkpoint
folder.
"""
