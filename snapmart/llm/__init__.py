"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions of DataFrames: token files
(``tokens``), similarity join (``similar``), fingerprints (``fingerprints``),
toxic passages (``toxicity``), text quality (``quality``), chat formatting
(``chat``), benchmark decontamination (``decontaminate``), language
identification (``language``), domain mixing (``mixing``), licence notices
(``licences``), sharding (``sharding``), alignment of two tokenizers
(``alignment``) and ranked search (``search``). ``queries`` binds them to a folder of tables. Nothing outside
this package depends on it.
"""
