"""Preparing text for training language models: filtering, deduplication, search, mixing, packing and sharding."""

from furrowlake.session import register_module_by_value

register_module_by_value(__name__)
