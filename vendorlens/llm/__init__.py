"""Preparing a text corpus for language-model training, as Spark jobs.

Each module holds one operator that takes DataFrames and parameters;
``jobs`` applies them to a folder of tables with the settings used in
production.
"""
