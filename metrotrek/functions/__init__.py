"""Scalar column expressions shared across jobs."""
