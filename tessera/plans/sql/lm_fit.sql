{bigrams}
