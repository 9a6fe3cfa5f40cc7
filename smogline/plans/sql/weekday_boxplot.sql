{boxplot}
