"""The analyses (lazy DataFrame functions) and the jobs that run and write them."""
