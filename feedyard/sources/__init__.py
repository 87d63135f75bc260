"""Readers that turn raw inputs (extract lines, files, workbooks, databases) into DataFrames."""
