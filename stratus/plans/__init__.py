"""The models, the rerunnable jobs and the named queries over a table folder."""
