"""DataFrame-in, DataFrame-out operators of the build, the checks and the audits."""
