"""Preparation of language-model training data: quality rules, tokenisation,
packing, web text extraction, toxicity, chat threads, near-duplicate and
repeated-passage removal, benchmark decontamination and WARC archives."""
