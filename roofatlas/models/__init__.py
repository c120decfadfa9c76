"""Statistical and machine learning jobs. They take the same arguments as the jobs in `roofatlas.plans`."""
