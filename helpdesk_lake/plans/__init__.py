"""Plans: the models wired together, the full refresh and the runnable jobs."""
