"""Structured Streaming versions of the cohort, touch-state, attribution and replay jobs.

Every query checkpoints its progress and state under a folder of the shared checkpoint
folder, and writes each micro-batch as a new attempt under a folder named after its epoch;
readers take the newest committed attempt of each epoch, so a micro-batch replayed after a
restart supersedes its own output instead of adding to it, and nothing is deleted.
"""
