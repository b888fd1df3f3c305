"""Keeping the mart current as rows arrive: batch upserts and streaming jobs."""
