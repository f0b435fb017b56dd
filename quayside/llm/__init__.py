"""Text operators for preparing large language-model training corpora."""
