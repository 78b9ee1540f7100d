"""Preparing text corpora for language-model training.

Each module holds one operator with a general DataFrame interface; ``jobs`` applies
them, with production settings, to the tables of a folder. Nothing outside this
package depends on it.
"""
