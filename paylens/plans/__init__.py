"""Table-level jobs, runnable jobs and their reference SQL."""
