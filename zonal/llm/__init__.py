"""Operations for preparing language-model training text and vectors on Spark."""
