"""Lightweight predictive models and tools for comparing features by predictive power."""
