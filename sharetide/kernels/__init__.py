"""NumPy kernels that tasks run on bounded blocks of rows. The operators define how rows are grouped into blocks."""
