"""Relational, cleaning, statistical and text operators over DataFrames."""
