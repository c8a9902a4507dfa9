"""Structured Streaming jobs: continuous landing of broker messages and
loading of runs as their manifests arrive."""
