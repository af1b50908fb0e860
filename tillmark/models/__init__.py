"""Fitted models. All passes over the members run in Spark; only parameters and bounded summaries are collected."""
