"""The user interaction graph, built from answers and comments, and the algorithms that run on it.

Edges are rows of ``src``, ``dst`` and ``weight``; an undirected graph stores both directions. Each
algorithm iterates until convergence and checkpoints its state to the shared scratch directory.
"""
