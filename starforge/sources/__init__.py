"""Where rows come from and go to: source tables, folders of raw files, the warehouse and scratch space."""
