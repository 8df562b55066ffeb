"""Jobs that prepare a text corpus for training language models.

One module per operator: ``sharding``, ``near_duplicates``, ``line_duplicates``, ``quality``,
``language``, ``repeats``, ``packing``, ``token_files``, ``decontamination``, ``extraction``,
``personal_data``, ``conversation_repair`` and ``prefix_trie``.
Each takes and returns DataFrames; ``reports`` applies them to the tables of a data folder.
"""
