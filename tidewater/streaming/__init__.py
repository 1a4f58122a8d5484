"""Incremental jobs over folders of files, with checkpointed progress and state."""
