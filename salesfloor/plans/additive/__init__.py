"""Regression models that separate the effects of tenure, timing, store and associate."""
