"""Link prediction operators, implemented as DataFrame transformations.

A *candidate* is a pair of vertices ``src < dst`` with no edge between them. A *scorer* returns
``src, dst, score`` for candidates, where a higher score means a more likely link.
"""
