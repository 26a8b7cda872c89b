"""Predictive models. Each trains on the rows before a cutoff and scores the rows on or after it."""
