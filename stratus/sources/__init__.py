"""Reading the recorded tables, the lake's layers and the catalog, and fetching over HTTP."""
