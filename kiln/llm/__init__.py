"""Operators that turn raw documents and web pages into training data.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to a folder of tables.  Nothing else in the library
imports this subpackage.
"""
