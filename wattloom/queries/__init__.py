"""Predefined queries over a folder of input tables.

Each query takes a SparkSession and the folder, runs the required plans or jobs, and returns a
DataFrame. Intermediate job output is written to the application's scratch folder.
"""
