"""ML models for traders, tokens and swaps. Features, training and scoring all run on Spark."""
