"""Binary classifiers: linear SVM, probit regression and classification trees."""
