"""Pipeline jobs: bronze (fetch, register, land), silver (parse, flatten,
merge) and their admin and audit companions."""
