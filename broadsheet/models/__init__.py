"""Model fitting: matrix factorisation, k-means and low-rank projections."""
