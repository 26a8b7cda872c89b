"""Maintenance bill ingestion, corrections and per-vehicle spending limit enforcement."""
