"""Composed workflows: preparation, model comparison, selection and scoring."""
