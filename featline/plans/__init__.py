"""Ready-to-run jobs: each function reads the tables it needs from a folder and
returns the result as a lazy DataFrame (writing tables where the job's purpose
is to produce one)."""
