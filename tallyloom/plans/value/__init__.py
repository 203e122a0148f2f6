"""Value prediction pipelines that predict and recover amounts from wide, sparse account snapshots."""
