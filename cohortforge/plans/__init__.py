"""The study jobs: DataFrames in, DataFrames out."""
