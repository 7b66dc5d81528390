"""DataFrame-to-DataFrame operators: tables, graphs, iterative algorithms, motifs, hashtags."""
