"""Jobs that prepare text corpora for language-model training: deduplication, filtering,
scoring, mixing, packing, sharding and token files."""
